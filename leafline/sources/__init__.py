"""Sources and sinks: farm tables, CSV, serial lines, directory trees and versioned tables."""
