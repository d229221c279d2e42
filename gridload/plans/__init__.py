"""Plans: the loads, batch runs, reports and the jobs built on them."""
