-- The mart's totals per row type and month.
-- Uses: final_bill
SELECT row_type, date_trunc('month', actual_date)::DATE AS month, count(*) AS row_count,
       coalesce(sum(COLUMNS('^(charges|gross_revenue|total_.*)$')), 0) AS "\0"
FROM final_bill
GROUP BY ALL
