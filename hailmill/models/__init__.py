"""Models fitted to cleaned trips.

Fitting scans the trips once and aggregates them into sums or weighted cells, whose number depends
on the features rather than the trip count. Iterative algorithms then run on those aggregates.
"""
