SELECT cell, grouping(cell) = 1 AS is_total, count(*) AS instances
FROM cell_instances
GROUP BY ROLLUP (cell)
