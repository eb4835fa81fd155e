-- An expression: how many of the six pollens have a value.
list_count([grass_pollen, ragweed_pollen, olive_pollen, mugwort_pollen, birch_pollen, alder_pollen])
