"""Shared DataFrame operators, each designed to tolerate heavy skew from a single hot key."""
