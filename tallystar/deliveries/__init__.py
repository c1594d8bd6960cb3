"""Jobs that process branch deliveries. A delivery is a folder with one branch's three tables as CSV."""
