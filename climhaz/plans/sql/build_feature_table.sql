-- The 45 model features per cell and day.
WITH @include(features)@
SELECT * FROM features
