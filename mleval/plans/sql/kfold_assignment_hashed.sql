-- Fold of every distinct row_id from the md5 of its decimal text.
SELECT DISTINCT row_id, CAST(('0x' || substr(md5(CAST(row_id AS VARCHAR)), 1, 8))::UBIGINT % 3 AS INTEGER) AS fold FROM train_rows
