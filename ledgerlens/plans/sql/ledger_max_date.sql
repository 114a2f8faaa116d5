-- The latest operation day and the window's first day.
SELECT d AS max_day, s AS window_start FROM ledger_end
