-- Flood, heatwave and compound labels per cell-day.
WITH @include(labels)@
SELECT * FROM labels
