-- The rows under an addendum's header, up to its cap.
SELECT * FROM addendum_rows WHERE headed AND depth > 0 AND depth <= coalesce(row_cap, depth)
