-- Pairwise-complete Pearson correlation of every feature pair.
WITH @include(correlations)@
SELECT * FROM correlations
