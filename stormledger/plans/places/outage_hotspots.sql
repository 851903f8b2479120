-- Blocks ranked by the outages in and around them.
WITH blocks AS (SELECT block_x, block_y, count(*) AS outages FROM {{outages_in_blocks}} GROUP BY ALL), areas AS (
    SELECT own.*, sum(other.outages)::BIGINT AS nearby_outages
    FROM blocks own JOIN blocks other
      ON other.block_x BETWEEN own.block_x - 1 AND own.block_x + 1 AND abs(other.block_y - own.block_y) <= 1
    GROUP BY ALL
)
SELECT own.*, max(other.nearby_outages) = own.nearby_outages AS is_peak,
       rank() OVER (ORDER BY own.nearby_outages DESC) AS hotspot_rank
FROM areas own JOIN areas other
  ON other.block_x BETWEEN own.block_x - 1 AND own.block_x + 1 AND abs(other.block_y - own.block_y) <= 1
GROUP BY own.block_x, own.block_y, own.outages, own.nearby_outages
