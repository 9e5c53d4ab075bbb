-- Daily weather per first delivery of each accepted payload, as the stream leaves it.
WITH @include(accepted)@
SELECT * FROM daily
