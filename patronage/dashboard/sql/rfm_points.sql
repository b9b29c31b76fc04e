SELECT user_id, frequency, monetary, recency_days, segment FROM customer_rfm_segments
