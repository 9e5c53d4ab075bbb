-- Exact profile of every column of the flat raw tables.
WITH @include(column_profile)@
SELECT * FROM profile
