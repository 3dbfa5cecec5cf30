SELECT table_name, row_count, revenue_sum, rank_sum FROM table_totals WHERE layer = 'reports'
