WITH delays AS (
    SELECT is_peak_hour, is_cologne_bottleneck, CASE WHEN delay_minutes > 5 THEN delay_minutes::DOUBLE END AS late
    FROM real_delays
    WHERE delay_minutes IS NOT NULL AND is_peak_hour IS NOT NULL AND is_cologne_bottleneck IS NOT NULL
), fitted AS (
    SELECT *, 1 + 1 / avg(ln(late / 5)) OVER flags AS tail_exponent, avg(late - 5) OVER flags AS mean_excess
    FROM delays
    WINDOW flags AS (PARTITION BY is_peak_hour, is_cologne_bottleneck)
), likelihoods AS (
    SELECT *, ln((tail_exponent - 1) / 5) - tail_exponent * ln(late / 5) AS power_law,
           -ln(mean_excess) - (late - 5) / mean_excess AS exponential
    FROM fitted
)
SELECT is_peak_hour, is_cologne_bottleneck, count(*) AS observations, count(late) AS tail_observations,
       tail_exponent, mean_excess, avg(power_law - exponential) AS power_law_advantage
FROM likelihoods
GROUP BY ALL
