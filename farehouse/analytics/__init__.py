"""Statistical estimates, graph analytics and ML models built on the warehouse's trip data."""
