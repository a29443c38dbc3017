-- The distinct applications that a model can learn from.
SELECT DISTINCT * FROM flags WHERE uid IS NOT NULL AND target IN (0, 1)
