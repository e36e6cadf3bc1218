"""Reports and analyses of readings, fault reports and river stations."""
