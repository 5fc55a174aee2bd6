WITH scored AS {holdout}
SELECT grp.*, * EXCLUDE (grp) FROM {areas}
