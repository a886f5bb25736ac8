"""Read-only reports on active users, their activities and their locations."""
