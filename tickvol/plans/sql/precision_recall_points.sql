WITH scored AS {holdout}
SELECT grp.*, * EXCLUDE (grp, gained) FROM {curve}
