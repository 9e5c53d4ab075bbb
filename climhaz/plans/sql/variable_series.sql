-- Long series of rainfall and rainfall_3d.
WITH @include(features)@
SELECT cell_id, date, 'rainfall' AS variable, rainfall AS value FROM features
UNION ALL SELECT cell_id, date, 'rainfall_3d', rainfall_3d FROM features
