SELECT now.*, earlier.place AS previous_place
FROM best_sellers now
LEFT JOIN best_sellers earlier
    ON earlier.prod_id = now.prod_id AND earlier.month_start = now.month_start - INTERVAL 1 MONTH
