"""Run parametrized test cases concurrently. On small tables, single-threaded query planning dominates run time."""

from concurrent.futures import ThreadPoolExecutor

THREADS = 6


def run_selected_cases(request, run_case):
    """Call `run_case(name)` for each selected test using the calling fixture and return completed futures by name."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(THREADS) as pool:
        return {
            name: pool.submit(run_case, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
