-- Feature pairs with absolute correlation above 0.98.
WITH @include(correlations)@
SELECT feature_b AS later_feature, feature_a AS earlier_feature, r FROM correlations WHERE r IS NOT NULL AND abs(r) > 0.98
