-- Imputed features scaled by training mean and population std.
WITH @include(scaled)@
SELECT * FROM scaled
