-- Full metric row per cell and stand-in model.
WITH @include(scoreboard)@
SELECT * FROM board
