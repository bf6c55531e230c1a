SELECT * FROM dim_blocks EXCEPT ALL SELECT DISTINCT * FROM dim_blocks
