-- The UTC instant of the enclosing row's raw_timestamp, if that is ISO-8601 with a zone.
SELECT make_timestamp(epoch_us(try_cast(raw_timestamp AS TIMESTAMPTZ)))
WHERE regexp_full_match(raw_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
