-- Each bill once.
SELECT DISTINCT * FROM billing_header
