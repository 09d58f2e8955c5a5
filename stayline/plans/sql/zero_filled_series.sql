-- The hourly series with 0 in every gap.
-- uses: hourly_series
SELECT coalesce(COLUMNS(*), 0) FROM hourly_series
