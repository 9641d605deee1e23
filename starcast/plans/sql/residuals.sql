-- The matched scores and labels that can be evaluated.
SELECT * FROM @align_scores_by_pair WHERE error IS NOT NULL
