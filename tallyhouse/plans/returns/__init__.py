"""Order return prediction."""
