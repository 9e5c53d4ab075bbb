-- Daily forecast weather per accepted payload and local date.
WITH @include(accepted)@
SELECT * FROM daily
