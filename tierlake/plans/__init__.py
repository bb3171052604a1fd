"""Jobs and refresh plans composed from the operators."""
