-- Each instance with the end of its run: its deletion, or else the table's horizon.
SELECT *, coalesce(deleted_at, max(greatest(launched_at, deleted_at)) OVER ()) AS ended_at
FROM cell_instances
