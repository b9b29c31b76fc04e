SELECT DATE '2024-06-30' AS as_of
