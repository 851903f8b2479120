-- Cells chained in space and time: the least cell number spreads until nothing changes.
WITH RECURSIVE cells AS (
    SELECT *, row_number() OVER (ORDER BY start_hour, block_x, block_y) AS cell
    FROM (
        SELECT date_trunc('hour', start_time) AS start_hour, block_x, block_y, count(*) AS outages,
               sum(customers) AS customers
        FROM {{outages_in_blocks}} WHERE start_time IS NOT NULL GROUP BY 1, 2, 3
    )
), touching AS (
    SELECT own.cell, other.cell AS neighbour
    FROM (SELECT *, start_hour + to_hours(unnest([-1, 0, 1])) AS near_hour FROM cells) own
    JOIN cells other ON other.start_hour = near_hour
    WHERE abs(other.block_x - own.block_x) <= 1 AND abs(other.block_y - own.block_y) <= 1
), labels(cell, least_cell) USING KEY (cell) AS (
    SELECT cell, cell FROM cells
    UNION ALL
    SELECT neighbour, min(labels.least_cell)
    FROM labels JOIN touching USING (cell) JOIN recurring.labels known ON known.cell = neighbour
    WHERE labels.least_cell < known.least_cell
    GROUP BY neighbour
)
SELECT min(start_hour) AS first_hour, arg_min(block_x, cell) AS block_x, arg_min(block_y, cell) AS block_y,
       max(start_hour) AS last_hour, count(*) AS cells, sum(outages)::BIGINT AS outages,
       sum(customers)::BIGINT AS customers
FROM cells JOIN labels USING (cell)
GROUP BY least_cell
