-- Equal-width bins per feature, by the finer of the Sturges and Freedman-Diaconis rules.
WITH numbers AS MATERIALIZED $boxed_numbers,
shapes AS (
    SELECT feature, min(x) AS low, max(x) - min(x) AS span,
           ceil(log2(count(*)) + 1) AS sturges,
           ceil(span / (2 * nullif(max(q3 - q1), 0) * pow(count(*), -1 / 3))) AS by_spread,
           if(span = 0, 1, least(greatest(sturges, by_spread), 10000))::INT AS n_bins
    FROM numbers
    GROUP BY feature
),
placed AS (
    SELECT feature, x,
           if(span = 0, 0, least(floor((x - low) * n_bins / span), n_bins - 1)) AS bin_no
    FROM numbers JOIN shapes USING (feature)
)
SELECT feature, bin_no::INT AS bin_no, low + bin_no * span / n_bins AS bin_low,
       low + (bin_no + 1) * span / n_bins AS bin_high, count(x) AS n_rows
FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM shapes)
LEFT JOIN placed USING (feature, bin_no)
GROUP BY ALL
