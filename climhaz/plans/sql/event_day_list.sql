-- Dates with a positive label, per cell and target.
WITH @include(labels)@
SELECT cell_id, 'flood' AS target, date FROM labels WHERE flood_target = 1
UNION ALL SELECT cell_id, 'heatwave', date FROM labels WHERE heatwave_target = 1
UNION ALL SELECT cell_id, 'compound', date FROM labels WHERE compound_target = 1
