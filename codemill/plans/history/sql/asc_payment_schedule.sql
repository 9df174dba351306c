WITH trimmed AS (
    SELECT *, regexp_replace(code, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS bare FROM addendum_data
), priced AS (
    SELECT
        lpad(rtrim(bare, '*'), 5, '0') AS hcpcs_code, replace(path[6:12], '/', '-') AS drop_month,
        indicator, rate::DECIMAL(12, 2) AS rate
    FROM trimmed
    WHERE addendum <> 'EE' AND regexp_matches(path, '^data/[0-9]{4}/(0[1-9]|1[0-2])/')
        AND regexp_full_match(bare, '[A-Za-z0-9]{3,5}\*?') AND regexp_matches(bare, '[0-9]')
        AND regexp_full_match(trimmed.rate, '[0-9]{1,9}(\.[0-9]{1,2})?')
), monthly AS (
    SELECT
        hcpcs_code, drop_month, first(indicator ORDER BY rate DESC, indicator DESC NULLS LAST) AS payment_indicator,
        max(rate) AS rate, count(DISTINCT rate) AS rate_count
    FROM priced GROUP BY ALL
)
SELECT
    *, lag(drop_month) OVER by_month AS previous_month, lag(rate) OVER by_month AS previous_rate,
    (rate - previous_rate)::DECIMAL(12, 2) AS rate_change
FROM monthly
WINDOW by_month AS (PARTITION BY hcpcs_code ORDER BY drop_month)
