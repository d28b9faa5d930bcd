"""Models and statistics learned from review decisions and order history."""
