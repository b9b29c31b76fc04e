SELECT if(is_loyalty, 'Loyalty', 'Non-Loyalty') AS group_label, * EXCLUDE (is_loyalty)
FROM loyalty_program_comparison
