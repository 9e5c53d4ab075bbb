-- Forward filled features, then training means.
WITH @include(imputed)@
SELECT * FROM imputed
