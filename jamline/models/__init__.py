"""Models that consume the training set.

Examples with identical model inputs are first aggregated into one weighted row. This does not affect the fit,
and the size of the optimiser's input then depends on the sensors and the calendar, not on the number of readings.
"""
