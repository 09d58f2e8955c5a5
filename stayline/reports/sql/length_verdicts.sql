-- The cohort's stays by the length of their series.
-- uses: series_lengths
SELECT verdict, count(lengths.bins) AS stays, coalesce(sum(lengths.bins), 0)::BIGINT AS bins,
    min(lengths.bins) AS shortest, max(lengths.bins) AS longest
FROM (SELECT unnest(['none', 'short', 'kept', 'long']) AS verdict)
LEFT JOIN series_lengths AS lengths USING (verdict)
GROUP BY verdict
