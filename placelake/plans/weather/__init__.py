"""Weather readings and the runs that fetch them."""
