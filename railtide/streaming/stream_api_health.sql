SELECT api, to_timestamp(epoch_us(fetched_at) // 900000000 * 900) AS period_start, count(*) AS requests,
       count(*) FILTER (http_status = 200) AS answered, count(*) FILTER (http_status = 429) AS limited,
       requests - answered - limited AS failed, answered / requests AS availability,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) >= 300000000) AS late_polls
FROM (SELECT DISTINCT * FROM board_polls)
GROUP BY 1, 2
