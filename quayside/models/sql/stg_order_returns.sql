SELECT * REPLACE (return_date::DATE AS return_date, refund_amount::DOUBLE AS refund_amount) FROM silver_returns
