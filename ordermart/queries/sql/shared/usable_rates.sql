SELECT rate_date, max(usdngn) AS usdngn
FROM fx_rates
WHERE rate_date IS NOT NULL AND usdngn > 0
GROUP BY ALL
