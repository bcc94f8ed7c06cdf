SELECT * EXCLUDE paired FROM breaks WHERE period = 202608
