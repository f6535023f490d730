SELECT 'debit_installments' AS rule, count(*) FILTER (WHERE payment_type = 'debit_card' AND payment_installments <> 1) AS violations FROM order_payments
UNION ALL SELECT 'credit_installments', count(*) FILTER (WHERE payment_type = 'credit_card' AND payment_installments < 1) FROM order_payments
UNION ALL SELECT 'single_installment', count(*) FILTER (WHERE payment_type IN ('boleto', 'voucher') AND payment_installments > 1) FROM order_payments
UNION ALL SELECT 'zero_value', count(*) FILTER (WHERE payment_value = 0) FROM order_payments
UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE payment_value < 0) FROM order_payments
UNION ALL SELECT 'nonpositive_total', count(*) FILTER (WHERE t <= 0) FROM (SELECT order_id, sum(payment_value) AS t FROM order_payments GROUP BY order_id)
