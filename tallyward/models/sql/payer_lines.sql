-- Each payer line once.
SELECT DISTINCT * FROM billing_subdetail
