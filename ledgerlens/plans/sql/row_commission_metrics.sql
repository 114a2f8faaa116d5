-- Rate and signed commission of each window row.
SELECT row_id, rk, contribution FROM window_facts
