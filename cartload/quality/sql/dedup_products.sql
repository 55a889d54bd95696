-- The surviving product row of each file and id.
SELECT * EXCLUDE (_rejection_reason) FROM screened_products
