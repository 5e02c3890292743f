WITH axis AS (
    SELECT min(age) - if(min(age) = max(age), 0.5, 0)::DOUBLE AS low,
           max(age) + if(min(age) = max(age), 0.5, 0)::DOUBLE AS high
    FROM aged_master
    HAVING count(age) > 0
)
SELECT CAST(bin AS INTEGER) AS bin, low + bin * (high - low) / 20 AS bin_low,
       low + (bin + 1) * (high - low) / 20 AS bin_high,
       (SELECT count(age) FROM aged_master
        WHERE least(floor((age - low) * 20 / (high - low)), 19) = bins.bin) AS count
FROM (SELECT *, unnest(range(20)) AS bin FROM axis) AS bins
