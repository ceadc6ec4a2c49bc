"""Column functions shared by the operators: text normalisation, number parsing,
keyed hashing and the personal-data detectors."""
