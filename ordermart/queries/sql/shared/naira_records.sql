-- with: current_refunds, usable_rates
-- Orders and current refunds with their amounts in naira.
WITH records AS (
    SELECT true AS is_order, order_id, customer_id, vendor_id, gross_amount AS amount, currency,
           created_at AS happened_at
    FROM fact_orders
    UNION ALL
    SELECT false, order_id, NULL, vendor_id, amount, currency, refunded_at FROM current_refunds
), dated AS (
    SELECT *, (happened_at AT TIME ZONE 'UTC')::DATE AS day FROM records
), quoted AS (
    SELECT *, (SELECT max(rate_date) FROM usable_rates WHERE rate_date <= day AND currency = 'USD')
               AS rate_date
    FROM dated
)
SELECT quoted.*, if(currency = 'NGN', 1, usdngn) AS rate,
       round(if(isnan(amount), NULL, amount)::DECIMAL(24, 6) * rate, 2) AS amount_ngn
FROM quoted LEFT JOIN usable_rates USING (rate_date)
