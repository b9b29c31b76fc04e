SELECT if(has_discount, 'Discounted', 'Full Price') AS group_label, * EXCLUDE (has_discount)
FROM discount_effectiveness
