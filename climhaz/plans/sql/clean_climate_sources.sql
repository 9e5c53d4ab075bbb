-- The three daily sources cleaned and full-outer joined on (cell_id, date).
WITH @include(aligned)@
SELECT * FROM aligned
