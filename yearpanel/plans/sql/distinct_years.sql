SELECT DISTINCT date FROM observations
