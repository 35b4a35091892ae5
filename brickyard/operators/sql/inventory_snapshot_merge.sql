WITH {{snapshots}}
SELECT * FROM snap
