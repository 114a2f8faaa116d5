-- The thirty window days.
SELECT CAST(e.s + CAST(i AS INTEGER) AS DATE) AS day, CAST(i + 1 AS INTEGER) AS day_index
FROM ledger_end e, range(30) AS r(i)
