-- An expression: the mean of the six pollens, a missing one as zero.
(coalesce(grass_pollen, 0) + coalesce(ragweed_pollen, 0) + coalesce(birch_pollen, 0)
 + coalesce(alder_pollen, 0) + coalesce(mugwort_pollen, 0) + coalesce(olive_pollen, 0)) / 6
