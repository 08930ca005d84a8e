"""Jobs and reports. Each public function takes a session and the folder holding the
input tables (plus optional parameters) and returns a lazy DataFrame."""
