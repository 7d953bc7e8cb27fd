from riskloom.cli import discover_module_jobs, main
from riskloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_module_jobs(jobs))
